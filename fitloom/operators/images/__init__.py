"""Operators on image, volume and annotation tables. See :mod:`fitloom.functions.images` for the image schema."""
