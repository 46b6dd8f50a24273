"""Generic DataFrame operators, independent of the cost centre domain."""
