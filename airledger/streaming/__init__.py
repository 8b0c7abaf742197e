"""Structured Streaming jobs that keep tables current as files and reports arrive.

Late data is never dropped, so none of them has a watermark. Each applies a micro-batch in a way that is safe to
repeat; together with the stream's checkpoint, a restart then loses and doubles nothing.
"""
