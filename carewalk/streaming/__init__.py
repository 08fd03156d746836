"""Streaming jobs that incrementally update tables as referral and directory lines arrive."""
