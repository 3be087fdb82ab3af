from attrlens.cli import main

main()
