"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

The rest of the library does not depend on this subpackage.
"""
