"""Named jobs over the feed's tables.

Each job takes a session and the folder holding ``tick_records``,
``tick_lines`` and ``bar_history`` and returns its result as a DataFrame.
Jobs that write (archives, stores, streams) write below the session's
shared ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
