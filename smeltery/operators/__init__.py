"""Generic DataFrame operators that take columns as arguments and assume no specific schema."""
