"""DataFrame operators: functions from DataFrames to DataFrames, independent of where the data lives."""
