"""Structured Streaming jobs: watermarked bars, stream alerts, archives and
the live store-and-alert job."""
