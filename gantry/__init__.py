"""gantry: Spark analytics over road-camera passage records.

A *checkpoint* (``monitor_id``) is a roadside site that owns several cameras; a
*passage* is one sighting of a vehicle (``car``, its plate) by one camera.  The
package answers the usual traffic questions over such records as plain
``DataFrame -> DataFrame`` functions built from Spark's own expressions:

* ``gantry.sources``   read and write passage tables, raw text lines, the
  camera registry, the live feed and text reports;
* ``gantry.functions`` column expressions shared by the operators (strict
  parsing, id padding, speed bands, hash sampling, half-up rounding);
* ``gantry.operators`` the analyses (flow rankings, camera health, trajectories
  and route funnels, plate-cloning alerts, sampling, windows, exports);
* ``gantry.streaming`` the same signals over a live feed with Structured
  Streaming;
* ``gantry.plans``     ready-to-run jobs that take a folder of tables.
"""

__version__ = "0.1.0"
