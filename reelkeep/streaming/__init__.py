"""Structured Streaming jobs.

Each job builds ready-to-start writers from a streaming DataFrame, so the caller chooses the source
and the trigger. Checkpoints and results are stored in a `Lake`, and restarting a job on the same
lake resumes it. No job sets a watermark: late data is never dropped, and results do not depend on
batch boundaries or arrival order. Job state is persisted in tables rather than in the streaming
state store.
"""
