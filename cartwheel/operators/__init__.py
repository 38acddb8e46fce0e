"""The analyses, marts, reports and data checks, as DataFrame functions."""
