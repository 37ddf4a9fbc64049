"""Structured Streaming jobs: envelope files and feature batches read as file streams, processed in
``foreachBatch`` with state and outputs keyed so that a replayed or restarted batch changes nothing."""
