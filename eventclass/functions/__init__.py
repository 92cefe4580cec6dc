"""Column expressions that run entirely in the JVM, with no reads or shuffles."""
