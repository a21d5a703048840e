"""The complaint-type classifier and smaller statistical models of network health."""
