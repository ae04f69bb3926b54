"""Schemas of the flight-offer document, requests, dimensions and tickets."""

# One endpoint of a flown segment: airport code, terminal, airport-local time.
ENDPOINT_DDL = "STRUCT<iataCode: STRING, terminal: STRING, at: STRING>"

SEGMENT_DDL = (
    f"STRUCT<departure: {ENDPOINT_DDL}, arrival: {ENDPOINT_DDL}, "
    "carrierCode: STRING, number: STRING, aircraft: STRUCT<code: STRING>, "
    "operating: STRUCT<carrierCode: STRING>, duration: STRING, id: STRING, "
    "numberOfStops: BIGINT, blacklistedInEU: BOOLEAN>"
)

ITINERARY_DDL = f"STRUCT<duration: STRING, segments: ARRAY<{SEGMENT_DDL}>>"

PRICE_DDL = (
    "STRUCT<currency: STRING, total: STRING, base: STRING, grandTotal: STRING, "
    "fees: ARRAY<STRUCT<amount: STRING, type: STRING>>, "
    "additionalServices: ARRAY<STRUCT<amount: STRING, type: STRING>>>"
)

TRAVELER_DDL = (
    "STRUCT<travelerId: STRING, fareOption: STRING, travelerType: STRING, "
    "price: STRUCT<currency: STRING, total: STRING, base: STRING>, "
    "fareDetailsBySegment: ARRAY<STRUCT<segmentId: STRING, cabin: STRING, "
    "fareBasis: STRING, brandedFare: STRING, class: STRING, "
    "includedCheckedBags: STRUCT<quantity: BIGINT>>>>"
)

# The offer document as the travel API returns it; every field nullable.
OFFER_FIELDS = [
    ("type", "STRING"),
    ("id", "STRING"),
    ("source", "STRING"),
    ("instantTicketingRequired", "BOOLEAN"),
    ("nonHomogeneous", "BOOLEAN"),
    ("oneWay", "BOOLEAN"),
    ("lastTicketingDate", "STRING"),
    ("numberOfBookableSeats", "BIGINT"),
    ("itineraries", f"ARRAY<{ITINERARY_DDL}>"),
    ("price", PRICE_DDL),
    ("pricingOptions", "STRUCT<fareType: ARRAY<STRING>, includedCheckedBagsOnly: BOOLEAN>"),
    ("validatingAirlineCodes", "ARRAY<STRING>"),
    ("travelerPricings", f"ARRAY<{TRAVELER_DDL}>"),
]

# The document as table columns.
OFFER_DDL = ", ".join(f"{name} {kind}" for name, kind in OFFER_FIELDS)

# A landed offer row: the document plus the request key and landing time.
LANDED_OFFER_DDL = "request_key STRING, landed_at TIMESTAMP, " + OFFER_DDL

# Field types of the nested parts of the offer document, for narrow reads.
SEGMENT_TYPES = {
    "departure": ENDPOINT_DDL, "arrival": ENDPOINT_DDL, "carrierCode": "STRING", "number": "STRING",
    "aircraft": "STRUCT<code: STRING>", "operating": "STRUCT<carrierCode: STRING>", "duration": "STRING",
    "id": "STRING", "numberOfStops": "BIGINT", "blacklistedInEU": "BOOLEAN",
}
FARE_TYPES = {
    "segmentId": "STRING", "cabin": "STRING", "fareBasis": "STRING", "brandedFare": "STRING",
    "class": "STRING", "includedCheckedBags": "STRUCT<quantity: BIGINT>",
}
TRAVELER_TYPES = {
    "travelerId": "STRING", "fareOption": "STRING", "travelerType": "STRING",
    "price": "STRUCT<currency: STRING, total: STRING, base: STRING>",
}
PRICE_TYPES = {"currency": "STRING", "total": "STRING", "base": "STRING", "grandTotal": "STRING"}
TOP_TYPES = dict(OFFER_FIELDS)


def _struct(types: dict[str, str], names) -> str:
    return "STRUCT<" + ", ".join(f"{n}: {types[n]}" for n in names) + ">"


def offer_read_ddl(columns=(), itinerary=(), segment=(), price=(), traveler=(), fare=()) -> str:
    """A read schema of landed offers holding only the named fields:
    top-level ``columns``, itinerary fields (``duration``), segment fields,
    price fields, traveller fields and fare-entry fields.  Reading Parquet
    with it skips every other nested field."""
    cols = ["request_key STRING", "landed_at TIMESTAMP"]
    cols += [f"{c} {TOP_TYPES[c]}" for c in columns]
    if itinerary or segment:
        fields = [f"{n}: STRING" for n in itinerary]
        if segment:
            fields.append(f"segments: ARRAY<{_struct(SEGMENT_TYPES, segment)}>")
        cols.append("itineraries ARRAY<STRUCT<" + ", ".join(fields) + ">>")
    if price:
        cols.append(f"price {_struct(PRICE_TYPES, price)}")
    if traveler or fare:
        fields = [f"{n}: {TRAVELER_TYPES[n]}" for n in traveler]
        if fare:
            fields.append(f"fareDetailsBySegment: ARRAY<{_struct(FARE_TYPES, fare)}>")
        cols.append("travelerPricings ARRAY<STRUCT<" + ", ".join(fields) + ">>")
    return ", ".join(cols)


# The leaves of a landed offer that silver rows and tickets read.
TICKET_READ_DDL = offer_read_ddl(
    columns=("lastTicketingDate", "validatingAirlineCodes"),
    segment=("departure", "arrival"), price=("currency", "grandTotal"), fare=("cabin",),
)

# Tickets plus what the offer search matches on.
SEARCH_READ_DDL = offer_read_ddl(
    columns=("id", "lastTicketingDate", "validatingAirlineCodes"),
    segment=("departure", "arrival"), price=("currency", "grandTotal"),
    traveler=("travelerType",), fare=("cabin",),
)

# What the fare, segment and quality reports read.
ANALYTICS_READ_DDL = offer_read_ddl(
    columns=("id", "lastTicketingDate", "numberOfBookableSeats", "validatingAirlineCodes"),
    itinerary=("duration",),
    segment=("departure", "arrival", "carrierCode", "id"),
    price=("currency", "grandTotal"),
    traveler=("travelerId", "travelerType"),
    fare=("segmentId", "cabin", "class", "includedCheckedBags"),
)

# Columns of a direct ticket, in output order.
DIRECT_COLUMNS = [
    "aeroportDepart", "villeDepart", "dateDepart",
    "aeroportArrivee", "villeArrivee", "dateArrivee",
    "devise", "prix", "compagnie", "lastTicketingDate",
]

# Columns of a one-stop ticket, in output order.
ONE_STOP_COLUMNS = [
    "aeroportDepart", "villeDepart", "dateDepart",
    "aeroportEscale", "villeEscale", "dateEscale",
    "aeroportArrivee", "villeArrivee", "dateArrivee",
    "devise", "prix", "compagnie", "lastTicketingDate",
]

# Fields of the client's ticket record, in record order.
RECORD_COLUMNS = [
    "aeroportDepart", "aeroportArrivee", "dateDepart", "dateArrivee",
    "villeDepart", "villeArrivee", "prix", "compagnie", "devise", "classe",
    "villeEscale", "dateEscale", "aeroportEscale", "lastTicketingDate",
]

AIRLINES_DDL = "Airline_name STRING, IATA STRING"
AIRPORTS_DDL = "IATA STRING, City STRING, Name STRING, Country STRING"
LEXICON_DDL = "token STRING, english STRING"

SEARCH_REQUESTS_DDL = "request_id BIGINT, received_ns BIGINT, body STRING"
JOB_MESSAGES_DDL = "message_id BIGINT, sent_at TIMESTAMP, body STRING"
OFFER_FILES_DDL = "file_name STRING, landed_at TIMESTAMP, content STRING"
