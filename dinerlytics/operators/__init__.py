"""Generic DataFrame operators: shares, top-n with ties, box statistics,
de-duplication, profiling and feature statistics."""
