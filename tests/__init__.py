"""Library test suite. All rows, addresses and access keys hard-coded in these tests are synthetic."""
