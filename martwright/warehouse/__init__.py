"""An event-tracking warehouse built with the library: its sources, models and monitors."""
