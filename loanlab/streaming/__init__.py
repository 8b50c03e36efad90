"""Structured Streaming jobs.

Each job processes the available input, writes its checkpoint and output under ``output_dir``, and returns the
cumulative result. Rerunning with the same ``output_dir`` resumes from the checkpoint. If ``interval`` is set, the job
keeps running and triggers at that interval instead.
"""
