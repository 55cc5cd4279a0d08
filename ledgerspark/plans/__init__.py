"""Batch jobs: each reads a ``Workspace``'s inputs, applies operators and writes to its output folder.

Every job can be interrupted at any point and rerun. Its writes are ordered to prevent data loss
and are idempotent: a repeated write is either skipped or a no-op.
"""
