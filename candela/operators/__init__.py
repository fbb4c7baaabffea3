"""DataFrame-to-DataFrame operators over keyed hourly series."""
