"""Writers for reports, text lines, databases and bulk transfers."""
