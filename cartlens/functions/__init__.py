"""Column expressions shared by the operators and plans. All of them run in the JVM."""
