"""Ticket semantics on hand-built offers (all made up for the test)."""

import datetime as dt

import pytest

from fareflow.operators import silver, tickets
from fareflow.schemas import LANDED_OFFER_DDL

AIRPORTS = [("CDG", "Paris"), ("ORY", "Paris"), ("MAD", "Madrid"), ("AMS", "Amsterdam"), ("ATH", "Athens")]
AIRLINES = [("Air France", "AF"), ("KLM", "KL"), ("Cargo Air", "LH"), ("Lufthansa", "LH")]
T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def seg(dep, arr, at="2026-03-01T10:00:00", arr_at="2026-03-01T12:00:00", carrier="AF", terminal=None, sid="1"):
    return {"departure": {"iataCode": dep, "terminal": terminal, "at": at},
            "arrival": {"iataCode": arr, "terminal": None, "at": arr_at},
            "carrierCode": carrier, "number": "1", "aircraft": None, "operating": None, "duration": "PT2H",
            "id": sid, "numberOfStops": 0, "blacklistedInEU": False}


def traveller(*cabins):
    return {"travelerId": "1", "fareOption": "STANDARD", "travelerType": "ADULT", "price": None,
            "fareDetailsBySegment": None if cabins == (None,) else
            [{"segmentId": "1", "cabin": c, "fareBasis": None, "brandedFare": None, "class": "Y",
              "includedCheckedBags": None} for c in cabins]}


def offer(key, itineraries, travellers, codes=("AF",), oid="1", total="100.00"):
    return {"request_key": key, "landed_at": T0, "type": "flight-offer", "id": oid, "source": "GDS",
            "instantTicketingRequired": False, "nonHomogeneous": False, "oneWay": True,
            "lastTicketingDate": "2026-02-01", "numberOfBookableSeats": 9,
            "itineraries": None if itineraries is None else [{"duration": "PT2H", "segments": s} for s in itineraries],
            "price": {"currency": "EUR", "total": total, "base": total, "grandTotal": total, "fees": None,
                      "additionalServices": None},
            "pricingOptions": None, "validatingAirlineCodes": None if codes is None else list(codes),
            "travelerPricings": travellers}


@pytest.fixture(scope="module")
def dims(spark):
    return (spark.createDataFrame(AIRLINES, "Airline_name STRING, IATA STRING"),
            spark.createDataFrame(AIRPORTS, "IATA STRING, City STRING"))


def run(spark, dims, offers):
    airlines, airports = dims
    df = spark.createDataFrame(offers, LANDED_OFFER_DDL)
    s = silver.silver_offers(df, airlines)
    return tickets.direct_tickets(s, airports).collect(), tickets.one_stop_tickets(s, airports).collect()


DIRECT = [seg("CDG", "MAD")]
ONE_STOP = [seg("CDG", "AMS"), seg("AMS", "ATH", at="2026-03-01T14:00:00", arr_at="2026-03-01T17:00:00")]


def test_travellers_multiply_direct_tickets(spark, dims):
    direct, _ = run(spark, dims, [offer("K1", [DIRECT], [traveller("ECONOMY")] * 3)])
    assert len(direct) == 3 and len(set(direct)) == 1


def test_repeated_airline_codes_multiply(spark, dims):
    direct, _ = run(spark, dims, [offer("K1", [DIRECT], [traveller("ECONOMY")] * 3, codes=("LH",))])
    assert len(direct) == 6
    assert {r.compagnie for r in direct} == {"Cargo Air", "Lufthansa"}


def test_one_stop_deduplicates_within_a_request(spark, dims):
    _, same_cabin = run(spark, dims, [offer("K1", [ONE_STOP], [traveller("ECONOMY")] * 3)])
    assert len(same_cabin) == 1
    _, mixed = run(spark, dims, [offer("K1", [ONE_STOP], [traveller("ECONOMY"), traveller("BUSINESS")])])
    assert len(mixed) == 2 and len(set(mixed)) == 1
    other_terminal = [seg("CDG", "AMS", terminal="2"), ONE_STOP[1]]
    _, terminals = run(spark, dims, [offer("K1", [ONE_STOP], [traveller("ECONOMY")]),
                                     offer("K1", [other_terminal], [traveller("ECONOMY")])])
    assert len(terminals) == 2 and len(set(terminals)) == 1
    _, ids_one_request = run(spark, dims, [offer("K1", [ONE_STOP], [traveller("ECONOMY")], oid="1"),
                                           offer("K1", [ONE_STOP], [traveller("ECONOMY")], oid="2")])
    assert len(ids_one_request) == 1
    _, ids_two_requests = run(spark, dims, [offer("K1", [ONE_STOP], [traveller("ECONOMY")], oid="1"),
                                            offer("K2", [ONE_STOP], [traveller("ECONOMY")], oid="2")])
    assert len(ids_two_requests) == 2


def test_segment_counts_decide_the_shape(spark, dims):
    three = [seg("CDG", "AMS"), seg("AMS", "MAD"), seg("MAD", "ATH")]
    assert run(spark, dims, [offer("K1", [three], [traveller("ECONOMY")])]) == ([], [])
    stop_flagged = [dict(seg("CDG", "MAD"), numberOfStops=1)]
    direct, one_stop = run(spark, dims, [offer("K1", [stop_flagged], [traveller("ECONOMY")])])
    assert (len(direct), len(one_stop)) == (1, 0)


def test_validating_airline_and_stopover_fields(spark, dims):
    flown_by_klm = [seg("CDG", "MAD", carrier="KL")]
    direct, _ = run(spark, dims, [offer("K1", [flown_by_klm], [traveller("ECONOMY")], codes=("AF",))])
    assert direct[0].compagnie == "Air France"
    change = [seg("AMS", "CDG", arr_at="2026-03-01T11:00:00"), seg("ORY", "MAD", at="2026-03-01T15:00:00")]
    _, one_stop = run(spark, dims, [offer("K1", [change], [traveller("ECONOMY")])])
    assert (one_stop[0].aeroportEscale, one_stop[0].dateEscale) == ("CDG", "2026-03-01T11:00:00")


def test_itineraries_and_fare_entries(spark, dims):
    direct, _ = run(spark, dims, [offer("K1", [DIRECT, DIRECT], [traveller("ECONOMY", "ECONOMY")])])
    assert len(direct) == 4 and {r.prix for r in direct} == {"100.00"}
    direct, one_stop = run(spark, dims, [offer("K1", [DIRECT], [traveller()]), offer("K2", [ONE_STOP], [traveller()])])
    assert (len(direct), len(one_stop)) == (0, 1)
    assert one_stop[0].aeroportDepart == "CDG"


@pytest.mark.parametrize("broken", [
    {"itineraries": None}, {"itineraries": []}, {"travellers": None}, {"travellers": []},
    {"codes": None}, {"codes": []}, {"codes": ("af",)}, {"codes": ("ZZ",)}, {"codes": (None,)},
])
def test_missing_parts_and_unknown_codes_give_nothing(spark, dims, broken):
    args = {"itineraries": [DIRECT], "travellers": [traveller("ECONOMY")], "codes": ("AF",)}
    args.update(broken)
    assert run(spark, dims, [offer("K1", args["itineraries"], args["travellers"], codes=args["codes"])]) == ([], [])


def test_unknown_airports_drop_tickets(spark, dims):
    assert run(spark, dims, [offer("K1", [[seg("cdg", "MAD")]], [traveller("ECONOMY")])]) == ([], [])
    assert run(spark, dims, [offer("K1", [[seg("CDG", "AMS"), seg("AMS", "XXX")]], [traveller("ECONOMY")])]) == ([], [])
