"""Generic DataFrame-to-DataFrame operators, parameterized by column name."""
