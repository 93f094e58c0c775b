"""Structured Streaming over watched folders: the line-stream reader
(``files``), the count jobs and their trigger/stop handling (``jobs``),
idempotent ``foreachBatch`` sinks (``sinks``), and the stateful operators
for the running totals log (``totals_log``) and the per-file event-time
watermark (``event_time``)."""
