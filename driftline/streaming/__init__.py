"""Tables maintained incrementally with Structured Streaming.

These tables accept arbitrarily late data, so watermarks cannot be used to evict state. The stored table serves as
the state instead: each micro-batch reads only the affected months and commits only the changed rows.
"""
