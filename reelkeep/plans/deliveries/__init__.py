"""Move deliveries from the inbox through the raw and processed zones into the warehouse."""
