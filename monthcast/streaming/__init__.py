"""Streaming jobs that update tables incrementally as fact files arrive.

Facts can arrive weeks late and must never be dropped, so a watermark could never evict state. These jobs therefore
keep their state in their output tables instead of the executors' state stores. Each table records its last
committed batch, so replaying a batch after a restart is idempotent.
"""
