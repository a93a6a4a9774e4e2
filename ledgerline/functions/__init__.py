"""Column expressions shared by the jobs: JSON field checks, ids and UTC time."""
