"""Streaming jobs that incrementally update tables as monthly rows and revisions arrive.

Late data is always accepted, so there are no watermarks. Each stream stores its checkpoint inside
its output table's directory and resumes from it when restarted with the same path.
"""
