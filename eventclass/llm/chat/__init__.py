"""Normalize chat logs with tool calls into canonical transcripts."""
