"""Column expressions shared by every operator; all of them run inside the JVM."""
