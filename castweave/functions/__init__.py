"""Column expressions shared by the jobs. All of them use only built-in Spark functions."""
