"""Price reports. All are built on the star join, so facts with orphan foreign keys are excluded."""
