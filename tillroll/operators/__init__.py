"""Generic DataFrame operators, parameterised by keys and columns."""
