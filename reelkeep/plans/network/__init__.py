"""Graph analytics on titles and people."""
