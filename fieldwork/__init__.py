"""fieldwork: Spark jobs for everyday operational data.

Attendance from badge swipes, movie-rating reports, geofencing of phone pings,
support-case streams, passenger-list cleaning and bulk database transfer, all
written as DataFrame and Structured Streaming code.
"""
