"""Extract archived API responses into landing files."""
