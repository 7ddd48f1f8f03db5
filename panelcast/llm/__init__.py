"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Words are delimited by ASCII whitespace, and null text is treated as an empty string.
- Unused columns are ignored or passed through. An output column overwrites an input column
  of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the shared directory in `spark.checkpoint.dir`, so jobs tolerate executor loss.
"""
