"""Generic DataFrame operators for change logs, parameterised by column name."""
