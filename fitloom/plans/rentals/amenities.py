"""Amenity flag definitions for the price model."""

# Each flag is set if a listing's amenities text contains one of these phrases (case-sensitive).
AMENITY_KEYWORDS = {
    "check_in_24h": ["24-hour check-in"],
    "air_conditioning": ["Air conditioning", "Central air conditioning"],
    "high_end_electronics": [
        "Amazon Echo",
        "Apple TV",
        "Game console",
        "Netflix",
        "Projector and screen",
        "Smart TV",
    ],
    "bbq": ["BBQ grill", "Fire pit", "Propane barbeque"],
    "balcony": ["Balcony", "Patio"],
    "nature_and_views": [
        "Beach view",
        "Beachfront",
        "Lake access",
        "Mountain view",
        "Ski-in/Ski-out",
        "Waterfront",
    ],
    "bed_linen": ["Bed linens"],
    "breakfast": ["Breakfast"],
    "tv": ["TV"],
    "coffee_machine": ["Coffee maker", "Espresso machine"],
    "cooking_basics": ["Cooking basics"],
    "white_goods": ["Dishwasher", "Dryer", "Washer"],
    "elevator": ["Elevator"],
    "gym": ["Exercise equipment", "Gym", "gym"],
    "child_friendly": ["Family/kid friendly", "Children", "children"],
    "parking": ["parking"],
    "outdoor_space": ["Garden", "Outdoor", "Sun loungers", "Terrace"],
    "host_greeting": ["Host greets you"],
    "hot_tub_sauna_or_pool": [
        "Hot tub",
        "Jetted tub",
        "hot tub",
        "Sauna",
        "Pool",
        "pool",
    ],
    "internet": ["Internet", "Pocket wifi", "Wifi"],
    "long_term_stays": ["Long term stays allowed"],
    "pets_allowed": ["Pets", "pet", "Cat(s)", "Dog(s)"],
    "private_entrance": ["Private entrance"],
    "secure": ["Safe", "Security system"],
    "self_check_in": ["Self check-in"],
    "smoking_allowed": ["Smoking allowed"],
    "accessible": ["Step-free access", "Wheelchair", "Accessible"],
    "event_suitable": ["Suitable for events"],
}
