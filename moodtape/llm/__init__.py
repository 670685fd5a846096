"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

All operators handle edge cases the same way, unless their docstring says otherwise:

- Null text is treated as an empty string, and texts of any length are processed without truncation.
- Empty input produces an empty result with the usual schema.
- Operators that add columns preserve all input rows, including duplicates, and all other columns.
  An input column with the same name as an output column is overwritten.
"""
