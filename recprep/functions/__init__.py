"""Native column expressions that run in the JVM and can be used in any ``select``."""
