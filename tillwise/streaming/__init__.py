"""Structured Streaming jobs that incrementally update stored tables as order lines arrive.

Each job reads its input table as a file stream, processes new files, and returns the stored
result. Rerunning with the same ``output_dir`` resumes from the checkpoint. Results are independent
of arrival order and micro-batch size.
"""
