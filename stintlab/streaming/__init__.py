"""Live tables, maintained incrementally by Structured Streaming.

Rows may arrive out of order, duplicated or days late, and all of them must be processed, so there
is no watermark. Each micro-batch recomputes the stored rows that it affects with the same operators
as the batch jobs, so a live table always equals the batch result over the data received so far.

`ordered_laps` makes the opposite trade-off: it rejects late laps and never updates an emitted row.
"""
