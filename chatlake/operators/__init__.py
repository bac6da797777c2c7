"""Transform raw messages into conversation features and the conversation mart."""
