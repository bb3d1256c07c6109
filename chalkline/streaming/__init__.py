"""Streaming jobs that update tables incrementally as files arrive.

Pitches can arrive weeks late and quotes days late, and none may be dropped, so a watermark could
never evict state. State is therefore kept in stored tables, from which a micro-batch reads only the
affected games or dates. Batch writes are idempotent, which together with Spark's checkpoint makes
every job exactly-once across restarts.
"""
