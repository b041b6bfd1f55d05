"""Data sources and sinks: input tables, archived files, exports and stores."""
