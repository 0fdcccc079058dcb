"""Streaming jobs that incrementally update output tables as files arrive.

Each `start_...` function takes streaming DataFrames and a store, and returns the running query.
Each job's entry point processes all available input, stops, and returns the result;
calling it again with the same `output` resumes from the checkpoint.
"""
