"""Batch jobs that read and write a `Store`. Each can be interrupted at any point and safely rerun."""
