"""Web clickstream: event cleaning, exports and session analytics."""
