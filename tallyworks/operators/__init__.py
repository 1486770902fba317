"""Generic, domain-independent DataFrame transforms.

No transform requires a single task to hold an entire group, regardless of group size.
"""
