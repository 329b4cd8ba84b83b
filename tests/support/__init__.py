"""Test data builders and simple reference implementations that share no code with the library."""
