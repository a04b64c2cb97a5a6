"""Column expressions shared by batch and streaming jobs. All of them run inside the JVM."""
