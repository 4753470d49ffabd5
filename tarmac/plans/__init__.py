"""End-to-end batch jobs that build, audit, write and publish the warehouse."""
