"""Structured Streaming jobs that process price files as they arrive.

Rows can arrive months late and must still be counted, so no job here uses a watermark. Each job stores
its checkpoint in the warehouse and can be stopped and restarted at any point.
"""
