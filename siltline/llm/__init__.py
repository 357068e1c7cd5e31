"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

All operators follow the same conventions. Null text is treated as an empty string. Empty input produces an empty
result with the usual schema. Extra input columns may have any name: those that collide with an output column are
overwritten, and the rest are never read.
"""
