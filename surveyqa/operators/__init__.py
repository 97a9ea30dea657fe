"""Survey operators: functions from DataFrames to DataFrames."""
