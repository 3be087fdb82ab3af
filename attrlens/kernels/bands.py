"""Split images into bands of rows to bound the memory used by temporary arrays."""

BAND_PIXELS = 1 << 19


def split_row_bands(height: int, width: int) -> list[slice]:
    """Return row slices of about `BAND_PIXELS` pixels each. Most images fit in a single band."""
    rows_per_band = max(BAND_PIXELS // width, 1)
    return [
        slice(start, min(start + rows_per_band, height))
        for start in range(0, height, rows_per_band)
    ]
