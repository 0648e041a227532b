"""Reconcile partner catalogues, which have no show ids, against the main catalogue."""
