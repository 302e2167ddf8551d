"""Structured Streaming versions of the incremental jobs (deaths pages, county records,
county deliveries), each restartable from its checkpoint without loss or repeats."""
