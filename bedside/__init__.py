"""Bedside-monitor waveform attribution and export on Apache Spark.

The package decodes JSON waveform frames, attributes each frame to the patient
encounter that occupied its bed (a backward as-of join with a 364-day look-back),
writes daily CSV files per encounter, source and unit, and quarantines every
frame that cannot be exported.  Batch and Structured Streaming jobs share the
same DataFrame transforms.
"""

__all__ = ["schemas", "session"]
