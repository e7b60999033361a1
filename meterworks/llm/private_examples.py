"""A small labelled table of sentences with and without personal data.

All names, numbers and addresses are made up. ``{kind:...}`` marks a span; the kinds are
email, ip, card and phone.
"""

EXAMPLES = """
Call me on {phone:020 7946 0018} after six.
Phone: {phone:(030) 901820-14}
You can reach the office at {phone:(415) 555-0132} or by post.
Tel. {phone:01632 960 983}, ask for Ann
Tél : {phone:01 99 00 42 17}
Telefon {phone:0151-23456789}, abends
Mi teléfono es {phone:91 555 01 27}.
fax {phone:(212) 555-0199} or mail
Text {phone:555-0147-220} to join the group
ring {phone:0044 20 7946 0321} tonight
mobile: {phone:07700 900461}
Ruf mich an: {phone:0049 30 901820}
My number is {phone:(303) 555-0175}, call any time.
Appelez le {phone:06 39 98 12 45} avant midi
contact {phone:+49 (0)30 901820} at work
Phone {phone:+1 (415) 555-0109} or visit us
Llame al {phone:+34 915 550 127} por favor
WhatsApp {phone:+44 7700 900 312}
Write to {email:ann.lee@mail.example.com} today.
mail: {email:j_roe77@example.org}
{email:sales@shop.example} answers within a day
Write to {email:ann.lee (at) example.com} today.
Mail an {email:jo.berg [at] example.de} bitte
contact {email:marta(at)example.es}, gracias
or {email:bob[at]mail.example.org} for details
Écrivez à {email:luc.roy (at) example.fr} avant lundi
E-mail: {email:kim@example}
send it to {email:jörg.müller@example.de} please
{email:info (at) club.example.net}
The server {ip:203.0.113.77} did not answer.
login from {ip:198.51.100.23} at night
Client {ip:192.0.2.146}, port 443
IP {ip:2001:db8::8a2e:370:7334} was blocked
from {ip:2001:db8:85a3::1} and others
Adresse {ip:2001:db8:0:12::f3} gesperrt
host {ip:2001:db8:ac10:fe01::} is down
Logged: {ip:2001:db8:1:2:3:4:5:67} ok
Card {card:4111 1111 1111 1111} was charged.
paid with {card:5500-0000-0000-0004} yesterday
Kreditkarte {card:4012888888881881} belastet
amex {card:378282246310005} please
Card number: {card:3782 822463 10005}
La carte {card:371449635398431} expire en mai
charge {card:3714 496353 98431} for the room
visa {card:4111.1111.1111.1111} ok
tarjeta {card:5105.1051.0510.5100} caducada
card {card:4012/8888/8888/1881} on file
Order 4111111111111112 has shipped.
Invoice 20260314 is due on 14 March 2026.
Version 10.4.2 fixes 23 bugs in 7 modules.
The meeting is at 10:30 in room 214.
Number 5927243074273351 thereof was lost
la 9807915762804490 de los
und 4845168114407320 im Werk
ISBN 978-3-16-148410-0 is out of print
It cost 1,299.00 euros in 2024, not 1,350.
Between 1914 and 1918 about 17,000 people moved.
token = "908038b7daaf91e730d2f64001c52934d43d9336"
commit 3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1 broke it
Lot 47369625730995 came on 3 pallets.
Section 4.2.1 says so on page 88.
Licensed under version 2.0 or 3.0 of the terms.
Die Strecke misst 12,5 km und steigt um 340 m.
Le 3 mai 1998, il avait 27 ans.
El 12/10/2025 llegaron 45 cajas de 20 kg.
2026-03-14 12:45:07 started run 1182
Follow @annlee and @the_club for news
3 eggs, 250 g flour, 100 ml milk
score 21-17, 15-21, 21-19
Flight 714 leaves at 06:45 from gate 22
x = 17 * 23 + 4096 / 8
serial 00-14-22-01-23-45 printed below
12 34 56 78 are the winning numbers
Values: 120 240 360 480 600 720
Pay 30 % now and 70 % by 2027-01-31.
chapters 1-12 and 14-20 were read
ratio 16:9 at 1920x1080 and 60 Hz
a::b and std::vector<int> in C++ 17
coordinates 48.2082, 16.3738 in degrees
Population 1 234 567 in 2011
Call number 823.914 on shelf 12
the year 2001: a trip in 9 parts
postcode 10115 Berlin or 75001 Paris
meet at 12 (noon) or at 3 (sharp)
50-60 guests at 8 tables
"""
