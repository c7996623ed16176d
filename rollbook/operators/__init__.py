"""Generic DataFrame operators, parameterised by column name and free of student domain logic."""
