"""rivulet: stateful stream analytics on Spark Structured Streaming.

The library decodes topic messages and CSV drops, assigns event-time
windows, deduplicates and joins streams under watermarks, writes to file,
memory, console and topic sinks with checkpoints, and reports on
checkpoint and output storage.  Every transform is a plain
``DataFrame -> DataFrame`` function that works on batch and streaming input.
"""

__version__ = "0.1.0"
