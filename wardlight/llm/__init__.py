"""Text corpus preparation for language model training: cleaning, scoring, mixing and encoding.

All operators follow these conventions; see each docstring for operator-specific behaviour:

- Null text is treated as an empty string, and long text is never truncated.
- An empty input DataFrame produces an empty result with the usual schema.
- When selecting by smallest ID, null IDs sort last.
- Extra columns are ignored or passed through, regardless of name. A column added by an operator
  overwrites any input column with the same name.
"""
