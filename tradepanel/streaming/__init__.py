"""Structured Streaming jobs that process new input files as they arrive.

Deliveries and corrections can arrive years late, so no job sets a watermark or drops late data.
"""
