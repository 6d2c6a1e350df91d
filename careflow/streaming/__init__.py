"""Structured Streaming jobs that incrementally update lake tables as files arrive.

Each ``keep_...`` function starts the queries for a streaming DataFrame and a lake. With an
``interval`` they run until stopped; without one they process the available data and terminate,
which suits a scheduled job. When restarted on the same lake, they resume from their checkpoints.

Each ``stream_...`` job runs one of these functions on a landing table in place, or on the ``inbox``
directory, and returns the output table. Rerunning with the same ``base`` processes only new files.
No job uses a watermark, because records arrive up to a year late and must still be counted.
"""
